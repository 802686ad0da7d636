"""Business metrics on revenue, deals, product adoption and support."""
