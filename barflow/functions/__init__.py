"""``Column`` expressions for timestamps, expiries, numbers, price validation and labels."""
