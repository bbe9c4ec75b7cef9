"""Models fitted to stored stays and to labelled name pairs."""
