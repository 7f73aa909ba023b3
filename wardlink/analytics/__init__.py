"""Descriptive reports on the cohort: outcomes, care pathways, modalities and comorbidity."""
