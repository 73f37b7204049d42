"""Statistical models that complement the fixed rules, trained with MLlib or from Spark aggregates."""
