"""Composable operators over the attendance tables."""
