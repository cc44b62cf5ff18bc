"""The five standard reports, plus additional breakdowns and trends for the incident export."""
