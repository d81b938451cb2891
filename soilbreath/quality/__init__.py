"""Data quality checks that locate data dropped, distorted or misinterpreted during processing."""
