"""Analytics built on the data models: trends, weather, maps, hotspots and forecasts."""
