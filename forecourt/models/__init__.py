"""Models trained on the registry: imputation, scoring, segmentation and record linkage."""
