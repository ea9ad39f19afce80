"""Data quality checks, gates and audits that locate issues and trace them to a delivery."""
