"""Table-level jobs: create and describe the tables, load and publish batches, lay tables out."""
