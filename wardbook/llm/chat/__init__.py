"""Convert chat records with varying schemas into training text with a loss mask."""
