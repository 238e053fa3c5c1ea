SELECT request_id, product, report_id, section_ord, section_id, evidence_packet FROM section_packets
