"""Jobs and reports over the forecast and order feeds, as DataFrame plans."""
