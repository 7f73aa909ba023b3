"""Statistical and predictive models fitted on the cohort."""
