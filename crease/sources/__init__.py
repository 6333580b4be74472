"""Reading the league tables and writing results."""
