"""Product analytics: browsing, conversion, market basket analysis and recommendations."""
