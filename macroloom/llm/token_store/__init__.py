"""Store a corpus as files of raw token ids, with constant-time document lookup by key."""
