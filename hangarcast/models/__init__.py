"""MLlib training on binned features, and scoring of saved decision trees as column expressions."""
