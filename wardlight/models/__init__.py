"""Models trained on admissions data: prediction, segmentation, forecasting and audit scoring."""
