"""Models trained on the warehouse: classification, regression, clustering, recommendation and entity resolution."""
