SELECT line_no, symbol, etf, security_class FROM classified
