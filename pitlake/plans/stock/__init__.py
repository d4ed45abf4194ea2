"""Spare parts inventory: balances, ageing, purchasing and links to orders."""
