"""Hospital feeds: HL7 v2 messages in JSON envelopes, and the patient tables built from them."""
