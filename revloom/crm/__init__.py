"""The wide CRM table for self-service reporting, and the reports based on it."""
