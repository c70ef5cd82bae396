"""Agent and manager performance against sales targets."""
