"""DataFrame transformations. The current time is always passed in as an argument."""
