"""bidlens: Spark jobs for mobile-advertising logs (ingest, traffic counts, funnels, app names, user profiles, locations, streams)."""
