"""Training, persistence and inference for the classifiers, segmentation model and anomaly forest."""
