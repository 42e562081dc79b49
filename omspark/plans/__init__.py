"""Models, reports and checks, as pure DataFrame-to-DataFrame functions."""
