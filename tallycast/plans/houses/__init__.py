"""House prices: cleaning and encoding listings, price models and appraisal accuracy."""
