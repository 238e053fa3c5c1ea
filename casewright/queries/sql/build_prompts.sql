SELECT request_id, section_ord, section_id, system_prompt AS system_message,
    'Instructions: ' || instructions || E'\n\nEvidence payload:\n' || evidence_packet AS user_message
FROM section_packets
