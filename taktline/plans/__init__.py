"""Report jobs: each reads the raw tables of one data folder and returns a
lazy DataFrame. Parameters default to the reports' standard settings."""
