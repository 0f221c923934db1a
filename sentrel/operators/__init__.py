"""DataFrame building blocks: features, models, labels, metrics, joins, top-k and sketches."""
