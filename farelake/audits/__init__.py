"""Data quality audits that find source data errors and measure their impact on published metrics."""
