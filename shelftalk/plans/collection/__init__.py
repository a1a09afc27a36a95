"""Jobs that process the captures of pending runs: review ingestion, product listings and audits of both."""
