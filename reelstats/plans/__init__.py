"""End-to-end jobs: the rating report, ingests and merges, and one job per query over a table folder."""
