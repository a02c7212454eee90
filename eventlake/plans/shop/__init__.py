"""Analytics on an online shop's three event streams: page views, cart events and orders."""
