"""Statistical models for turnaround, test volume, patient segmentation and feed anomalies."""
