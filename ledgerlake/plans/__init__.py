"""Plans: curation, reports, generation and the SQL that publishes them."""
