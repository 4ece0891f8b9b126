"""Mine collocations: frequent phrases whose words co-occur more often than expected by chance."""
