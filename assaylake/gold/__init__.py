"""Gold layer: the turnaround fact table, its dimensions and the summary tables."""
