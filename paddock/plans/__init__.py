"""The jobs: ingestion, presentation tables, standings, dominance analysis and reports."""
