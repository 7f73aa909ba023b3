"""Composable DataFrame operators used to build every job."""
