"""Tables built on the raw feeds: typed staging tables, SQL models and business marts."""
