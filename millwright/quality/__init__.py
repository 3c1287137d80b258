"""Data quality jobs: constraint validation, row reconciliation, label audits and sensor fault detection."""
