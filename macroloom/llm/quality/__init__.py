"""Document quality scoring by perplexity under a model of trusted text. Entry point: `classifier`."""
