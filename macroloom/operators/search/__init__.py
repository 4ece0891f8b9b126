"""Series search by fuzzy text matching or description embedding similarity."""
