"""Real-time and batch analytics for an online shop, built on PySpark."""
