"""Models trained on the loan portfolio: risk scorecards, borrower segments, occupations and anomaly detection."""
