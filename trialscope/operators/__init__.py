"""DataFrame-to-DataFrame operators over the field-trial tables."""
