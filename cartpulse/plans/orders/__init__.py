"""Orders and revenue: the order table, its breakdowns, checks and forecasts."""
