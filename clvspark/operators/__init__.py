"""DataFrame -> DataFrame operators: cleaning, RFM, profiling, models,
features, evaluation and segmentation."""
