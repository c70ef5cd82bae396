"""Standard sales reports. They include completed sales only and express percentages on a 0-100 scale."""
