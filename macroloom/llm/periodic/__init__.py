"""Find and collapse periodic runs: spans of text that repeat the same word sequence."""
