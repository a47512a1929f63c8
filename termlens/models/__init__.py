"""Models that use the selected terms as their features."""
