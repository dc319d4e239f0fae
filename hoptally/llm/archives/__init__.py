"""Web archives packaged as ZIP files (WACZ): WARC members stored without ZIP compression, plus a CDXJ index."""
