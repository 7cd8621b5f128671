"""Dashboard reports on turnaround, workload, patients and stock."""
