"""Sales, economic, weather and transit reports that supplement the gold models."""
