"""Page-view analytics on Spark: archive a topic, count views by postcode and minute, and backfill the counts."""
