"""Value normalisation for amounts, rates, timestamps and nested CRM fields."""
