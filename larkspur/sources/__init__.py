"""Reading and writing the CRM tables."""
