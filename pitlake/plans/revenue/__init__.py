"""Revenue analysis by period, region, vehicle, payment method and price."""
