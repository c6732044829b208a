"""Client registry and request log audits for a one-time password (OTP) service."""
