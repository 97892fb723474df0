"""Cross-checks of the experiment lift that compare managed and organic riders around the launch."""
