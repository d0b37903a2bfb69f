"""Device activity analytics: daily actives, retention, sessions and audiences."""
