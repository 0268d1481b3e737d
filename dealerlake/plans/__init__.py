"""Jobs of the data lake: cleaning, warehouse loads, reports, views and the change feed."""
