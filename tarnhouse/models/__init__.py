"""Data models: four materialized bronze tables, four silver views and six gold views."""
