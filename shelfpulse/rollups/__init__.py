"""The four sales roll-ups and the jobs that load, refresh and check them."""
