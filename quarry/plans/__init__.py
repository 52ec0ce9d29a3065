"""Ready-made jobs, one module per dataset, each as a transform and as a ``(spark, root)`` runner."""
