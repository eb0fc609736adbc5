"""DataFrame -> DataFrame jobs over the distinct, paired feed."""
